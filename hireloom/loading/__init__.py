"""Load landing files into raw tables, and export records back to the landing format."""
