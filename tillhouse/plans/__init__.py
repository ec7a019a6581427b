"""The daily pipeline (raw exports to bronze, silver, gold and serving tables) and its reports."""
