"""Column expressions that give the same result under any session time zone or ANSI mode."""
