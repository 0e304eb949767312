"""Reading the shop's tables and raw drops; writing report files."""
