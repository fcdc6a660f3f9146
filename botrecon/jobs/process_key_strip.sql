SELECT process, regexp_replace(process, '^\s+|\s+$', '', 'g') AS process_key FROM sources
