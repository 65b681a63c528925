"""Data quality checks for issues in the exports, changes made by cleaning and issues remaining in the warehouse."""
