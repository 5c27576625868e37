"""One-off migration from the string-typed legacy store to the typed tables."""
