"""Reference SQL (DuckDB) for the zone manifests, over the ``landing_files`` table."""

_ZONE = """
{zone} AS (
  SELECT path, length, modified_at,
         split_part(path, '/', 2) AS name,
         regexp_replace(substr(path, length('{zone}/') + 1), '^[^/]*/?', '') AS file,
         substr(path, length('{zone}/') + 1) AS below
  FROM landing_files
  WHERE starts_with(path, '{zone}/') AND length > 0
    AND NOT starts_with(split_part(path, '/', -1), '_')
    AND NOT starts_with(split_part(path, '/', -1), '.')
)"""

MANIFEST_PENDING_SQL = f"""
WITH {_ZONE.format(zone='landing')}, {_ZONE.format(zone='working')}
SELECT name, file, length FROM landing l
WHERE NOT EXISTS (SELECT 1 FROM working w WHERE w.below = l.below)
"""

STALE_WORKING_FILES_SQL = f"""
WITH {_ZONE.format(zone='landing')}, {_ZONE.format(zone='working')}
SELECT name, file, length, modified_at FROM working w
WHERE NOT EXISTS (SELECT 1 FROM landing l WHERE l.below = w.below)
"""
