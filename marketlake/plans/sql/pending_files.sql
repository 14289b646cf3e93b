-- Landed files with no registered twin of equal path, size and modification time.
SELECT l.path, l.size_bytes, l.modified_at FROM landed_files l
WHERE NOT EXISTS (SELECT 1 FROM file_log f
                  WHERE f.path = l.path AND f.size_bytes = l.size_bytes AND f.modified_at = l.modified_at)
