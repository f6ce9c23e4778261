"""Column expressions shared by the loads and reports: text, dates, money and display formatting."""
