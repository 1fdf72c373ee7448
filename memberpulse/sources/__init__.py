"""Reading inputs, publishing tables and locating the shared working folder."""
