"""Business reports. Each report is a function that takes tables keyed by name and returns a DataFrame.

Reports that take ``star`` query the warehouse; those that take ``source`` query the production tables.
Strings are always grouped by exact value, and nulls form their own group.
"""
