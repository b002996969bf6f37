SELECT DISTINCT * FROM search_history
