-- uses: entity_spans
SELECT * FROM entity_spans WHERE entity_type IN ('PERSON', 'LOCATION', 'ORGANIZATION')
