-- PageRank of each year's zone flow graph (damping 0.85, rank of zones without outgoing
-- trips spread evenly) by 200 rounds of power iteration in a recursive query.
WITH RECURSIVE trips AS ({{conformed_trips}}),
e AS (SELECT year, pu_id AS src, do_id AS dst, CAST(count(*) AS DOUBLE) AS w FROM trips
      WHERE pu_id IS NOT NULL AND do_id IS NOT NULL GROUP BY ALL),
o AS (SELECT year, src, sum(w) AS out FROM e GROUP BY ALL),
p AS (SELECT e.year, e.src, e.dst, e.w / o.out AS share FROM e JOIN o USING (year, src)),
nd AS (SELECT DISTINCT year, node FROM (SELECT year, src AS node FROM e UNION ALL SELECT year, dst FROM e)),
n AS (SELECT year, CAST(count(*) AS DOUBLE) AS n FROM nd GROUP BY year),
nodes AS (SELECT nd.year, nd.node, n.n, (o.src IS NULL) AS dangling FROM nd JOIN n USING (year)
          LEFT JOIN o ON o.year = nd.year AND o.src = nd.node),
pr(it, year, node, rank) AS (
  SELECT 0, year, node, 1.0 / n FROM nodes
  UNION ALL
  SELECT c.it + 1, x.year, x.node,
         0.15 / x.n + 0.85 * (coalesce(f.inflow, 0) + coalesce(d.dmass, 0) / x.n)
  FROM pr c
  JOIN nodes x ON x.year = c.year AND x.node = c.node
  LEFT JOIN (SELECT p.year, p.dst AS node, sum(r.rank * p.share) AS inflow
             FROM p JOIN pr r ON r.year = p.year AND r.node = p.src GROUP BY ALL) f
         ON f.year = x.year AND f.node = x.node
  LEFT JOIN (SELECT r.year, sum(r.rank) AS dmass FROM pr r JOIN nodes z ON z.year = r.year AND z.node = r.node
             WHERE z.dangling GROUP BY ALL) d ON d.year = x.year
  WHERE c.it < 200)
SELECT year, node AS location_id, rank FROM pr WHERE it = 200
