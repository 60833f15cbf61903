-- Distinct capitalised names of two to four words in every hot-log description, sorted.
SELECT write_seq,
       coalesce(list_sort(list_distinct(regexp_extract_all(description, '\p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+){1,3}'))), []) AS entities
FROM hot_articles
