"""Models fitted to sales and inventory history."""
