"""Management reports as numeric results, display-formatted text and chart series."""
