-- uses: listings, newest_rows
SELECT * FROM listings SEMI JOIN newest_rows USING (row_id)
