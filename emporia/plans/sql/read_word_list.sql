-- Distinct non-empty words, exact text.
SELECT DISTINCT word FROM word_list WHERE word IS NOT NULL AND word <> ''
