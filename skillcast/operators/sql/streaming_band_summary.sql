-- uses: band_summary_6h
SELECT * FROM band_summary_6h
