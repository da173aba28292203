"""Report tables for the sales, customer, forecast and inventory dashboards."""
