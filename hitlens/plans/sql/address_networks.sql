WITH RECURSIVE pairs AS (
    SELECT ip, u, count(*) AS n FROM (
        SELECT ip, randPAS_user_agent_id AS u FROM hits UNION ALL SELECT ip, randPAS_user_agent_id FROM hits_legacy)
    WHERE ip IS NOT NULL GROUP BY ip, u
), addresses AS (
    SELECT ip, sum(n)::BIGINT AS requests, count(u) AS browsers FROM pairs GROUP BY ip
), linked AS (
    SELECT ip, u FROM pairs JOIN addresses USING (ip) WHERE browsers <= 20 AND n >= 2 AND u IS NOT NULL
), edges AS (
    SELECT DISTINCT a.ip AS a, b.ip AS b FROM linked a JOIN linked b USING (u) WHERE a.ip <> b.ip
), reached AS (
    SELECT ip, ip AS other FROM addresses
    UNION
    SELECT r.ip, e.b FROM reached r JOIN edges e ON r.other = e.a
), placed AS (
    SELECT ip, min(other) AS network, any_value(requests) AS requests FROM reached JOIN addresses USING (ip) GROUP BY ip
)
SELECT ip, network, count(*) OVER w AS network_addresses, requests, (sum(requests) OVER w)::BIGINT AS network_requests,
       sum(requests) OVER w > 100 AS is_busy
FROM placed WINDOW w AS (PARTITION BY network)
