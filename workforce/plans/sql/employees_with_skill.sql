-- Complete rows listing 'python', ignoring case and surrounding white space.
SELECT id, name, metadata['department'] AS department, skills FROM employees
WHERE id IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL AND salary IS NOT NULL AND NOT isnan(salary) AND len(list_filter(skills, lambda s: lower(regexp_replace(s, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}\x{1680}\x{0085}\x{2028}\x{2029}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}\x{1680}\x{0085}\x{2028}\x{2029}]+$', '', 'g')) = 'python')) > 0
