"""Writers: table replacement, appends, keyed merges and landing files."""
