SELECT file_name, kind, 'https://archive.example/daily' || folder || file_name AS url
FROM (SELECT station_id || '.csv.gz' AS file_name, 'observations' AS kind, '/by_station/' AS folder
      FROM configured_stations WHERE station_id IS NOT NULL
      UNION
      SELECT unnest(['stations.txt', 'inventory.txt', 'countries.txt', 'readme.txt']), 'metadata', '/')
ANTI JOIN landed_files USING (file_name)
