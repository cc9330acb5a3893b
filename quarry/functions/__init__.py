"""Column expressions shared by the operators: tokens, strict parsing, UTC calendars."""
