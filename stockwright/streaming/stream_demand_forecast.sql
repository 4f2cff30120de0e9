-- uses: forecast_months
SELECT * FROM forecast_months
