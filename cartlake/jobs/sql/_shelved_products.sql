SELECT p.*, c.category_name FROM products p JOIN categories c USING (category_id)
