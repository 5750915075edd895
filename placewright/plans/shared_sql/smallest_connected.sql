-- Per member of the relation memberships(member, link), the smallest member that shared links connect it with.
WITH RECURSIVE stars AS (
    SELECT member AS a, min(member) OVER (PARTITION BY link) AS b FROM memberships WHERE link IS NOT NULL
),
edges AS (SELECT * FROM (SELECT a, b FROM stars UNION SELECT b, a FROM stars)),
reached AS (
    SELECT member AS origin, member FROM memberships WHERE member NOT IN (SELECT a FROM edges WHERE b < a)
    UNION
    SELECT origin, b FROM reached JOIN edges ON a = member WHERE b > origin
)
SELECT member, min(origin) AS smallest FROM reached GROUP BY member
