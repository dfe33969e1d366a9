-- Sales change rows stamped at or before the mark of their sync.
SELECT s.*, m.mark FROM sales_info s JOIN marks_sales_info m ON s._sync_id = m._sync_id
WHERE s._extracted_at <= m.mark
