-- uses: linked_documents
SELECT doc_id, n_shingles, component_id FROM linked_documents
