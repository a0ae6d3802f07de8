-- uses: network_steps
WITH RECURSIVE links (slug, here, there) AS (
    SELECT slug, node, next_node FROM network_steps WHERE node <> next_node
    UNION SELECT slug, next_node, node FROM network_steps WHERE node <> next_node
), reached (slug, node, here) AS (
    SELECT slug, node, node FROM network_steps
    UNION SELECT slug, node, there FROM reached JOIN links USING (slug, here)
)
SELECT slug, node, min(here) AS component, count(*) AS component_size,
    (SELECT count(*) FROM links l WHERE l.slug = r.slug AND l.here = r.node) AS degree
FROM reached r
GROUP BY slug, node
