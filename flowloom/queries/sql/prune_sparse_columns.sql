WITH train AS (FROM @clean_sessions WHERE split = 'train')
FROM @column_presence
