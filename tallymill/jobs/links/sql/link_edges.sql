-- The distinct links.
-- uses: valid_link_lines
SELECT DISTINCT page AS src, unnest(targets) AS dst FROM valid_link_lines
