-- The daily folders give the same report as the plain table.
-- uses: august_daily_spend
SELECT * FROM august_daily_spend ORDER BY pdate
