"""Revenue, promotion and stock reports."""
