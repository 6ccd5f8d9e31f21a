"""tarifflow: Spark jobs that turn dated tariff deliveries into standardized tables.

Countries deliver dated CSV files and workbooks of electricity tariffs. The
library picks each country's newest delivery, parses and aligns the files,
standardizes names, dates and codes, publishes raw and standardized tables,
audits which tariffs have expired, and reports on the whole delivery history.
"""

__all__ = ["config"]
