"""Financial, trip and customer analytics that supplement the daily reports."""
