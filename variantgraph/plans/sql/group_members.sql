WITH RECURSIVE items AS (
  SELECT DISTINCT node FROM (SELECT node_l AS node FROM link_pairs UNION ALL SELECT node_r FROM link_pairs)
), keyed AS (
  SELECT node, row_number() OVER (ORDER BY node NULLS FIRST) AS nid FROM items
), le AS (
  SELECT a.nid AS x, b.nid AS y FROM link_pairs p
  JOIN keyed a ON a.node IS NOT DISTINCT FROM p.node_l JOIN keyed b ON b.node IS NOT DISTINCT FROM p.node_r
), ce AS (SELECT x, y FROM le UNION SELECT y, x FROM le),
r(nid, c) AS (SELECT nid, nid FROM keyed UNION SELECT r.nid, ce.y FROM r JOIN ce ON r.c = ce.x),
lab AS (SELECT nid, min(c) AS comp FROM r GROUP BY nid),
g AS (SELECT keyed.node, dense_rank() OVER (ORDER BY lab.comp) AS group_id FROM keyed JOIN lab USING (nid))
SELECT group_id, string_agg(coalesce(node, 'NULL'), ',' ORDER BY coalesce(node, 'NULL')) AS members FROM g GROUP BY group_id
