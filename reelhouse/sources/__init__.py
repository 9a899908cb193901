"""Reading inputs and writing, publishing and naming output tables."""
