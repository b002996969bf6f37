-- uses: search_categories
SELECT search_id, category, phrase, books, rating FROM search_categories
