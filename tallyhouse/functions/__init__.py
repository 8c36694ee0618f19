"""Column expressions for dates, money, text and raw values. None of them uses a Python UDF."""
