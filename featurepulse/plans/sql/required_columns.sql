-- Required event columns each landed file's header lacks, ascending.
SELECT source_file,
  list_sort(list_filter(['event', 'feature_id', 'timestamp', 'user_id'], lambda c: NOT list_contains(string_split(header, ','), c))) AS missing
FROM landing_files
