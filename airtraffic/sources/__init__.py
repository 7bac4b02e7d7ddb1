"""Reading the tables and writing the bronze, silver, warehouse and gold layers."""
