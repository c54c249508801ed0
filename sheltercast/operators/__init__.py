"""Generic DataFrame operators; they take column names as arguments."""
