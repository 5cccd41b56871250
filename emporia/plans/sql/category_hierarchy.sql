-- Level-3 categories with their level-2 and level-1 names.
SELECT c3.id, c3.name AS b3name, c2.id AS category2_id, c2.name AS b2name, c1.id AS category1_id, c1.name AS b1name
FROM category_dim c3
JOIN category_dim c2 ON c3.parent_id = c2.id AND c2.level = 2
JOIN category_dim c1 ON c2.parent_id = c1.id AND c1.level = 1
WHERE c3.level = 3
