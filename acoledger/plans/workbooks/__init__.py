"""Fact tables from the benchmark and expenditure workbooks. All deliveries are kept and ranked."""
