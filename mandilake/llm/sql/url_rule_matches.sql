-- Each page's host and path, and the longest rule that fits them.
WITH rules(host, path) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'), ('com', '/de/')
), parsed AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT *, (
    SELECT arg_max(r.host || r.path, length(r.host || r.path)) FROM rules r
    WHERE ends_with('.' || parsed.host, '.' || r.host) AND starts_with(parsed.path, r.path)
) AS rule
FROM parsed
