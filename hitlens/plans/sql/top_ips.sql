-- Ten busiest addresses, ties by address.
SELECT ip, count(*) AS requests FROM hits WHERE ip IS NOT NULL
GROUP BY ip ORDER BY requests DESC, ip LIMIT 10
