-- uses: admission_documents
SELECT subject_id, hadm_id, test,
  list_filter(regexp_split_to_array(lower(document), '[^a-zA-Z0-9_]'),
              lambda x: x <> '' AND NOT list_contains(['am', 'an', 'are', 'been', 'but', 'did', 'do', 'he', 'her',
                                                  'his', 'it', 'its', 'or', 'she', 'they', 'we'], x)) AS tokens
FROM admission_documents
