SELECT * FROM @monthly_sales_report
