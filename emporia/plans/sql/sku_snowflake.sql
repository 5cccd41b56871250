-- Every sku with its spu, brand and category names; a missing level nulls the levels above it.
SELECT s.id AS sku_id, s.sku_name, p.spu_name, b.tm_name, c3.name AS category3_name,
       c2.name AS category2_name, c1.name AS category1_name
FROM sku_dim s
LEFT JOIN spu_dim p ON p.id = s.spu_id
LEFT JOIN brand_dim b ON b.id = s.tm_id
LEFT JOIN category_dim c3 ON c3.id = s.category3_id AND c3.level = 3
LEFT JOIN category_dim c2 ON c2.id = c3.parent_id AND c2.level = 2
LEFT JOIN category_dim c1 ON c1.id = c2.parent_id AND c1.level = 1
