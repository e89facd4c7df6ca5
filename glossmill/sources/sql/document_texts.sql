-- Each listed name with the text of its newest readable file.
SELECT doc_name, path,
    regexp_replace(regexp_replace(content, '\r\n?', chr(10), 'g'),
        '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS doc_text
FROM doc_manifest JOIN doc_files USING (path)
WHERE doc_name <> '' AND content IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY doc_name ORDER BY modified_at DESC, path DESC) = 1
