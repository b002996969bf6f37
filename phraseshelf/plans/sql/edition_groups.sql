-- uses: identifier_groups
SELECT * FROM identifier_groups
