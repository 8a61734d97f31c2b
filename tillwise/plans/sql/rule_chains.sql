WITH RECURSIVE links AS (
    SELECT premise, conclusion, confidence FROM rules WHERE hits >= 2
),
chains AS (
    SELECT premise, conclusion, 1 AS steps, confidence AS worth FROM links
    UNION ALL
    SELECT chains.premise, links.conclusion, steps + 1, worth * confidence
    FROM chains JOIN links ON links.premise = chains.conclusion
    WHERE steps < 3
)
SELECT premise, conclusion, min(steps) AS hops, max(worth) AS strength
FROM chains WHERE premise <> conclusion
GROUP BY ALL
HAVING hops > 1
