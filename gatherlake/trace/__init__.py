"""Apply each mart rule individually to full tables to trace how a value was derived."""
