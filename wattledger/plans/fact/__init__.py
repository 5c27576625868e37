"""The settlement-period fact table: DataFrame and SQL builds, validation, publishing and reports."""
