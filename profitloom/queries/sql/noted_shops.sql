-- The shops whose operator left a note.
SELECT DISTINCT shop_id FROM landed_files WHERE file_name = 'report_context.md' AND trimmed(note_text) <> ''
