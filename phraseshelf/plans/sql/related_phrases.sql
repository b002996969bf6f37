-- uses: related_pairs
SELECT phrase_a, phrase_b, shared_books, similarity FROM related_pairs
