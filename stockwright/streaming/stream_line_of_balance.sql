-- uses: revised_running_balance
SELECT * FROM revised_running_balance
