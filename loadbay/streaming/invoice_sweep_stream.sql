-- uses: unreported_trailers
SELECT * FROM unreported_trailers
