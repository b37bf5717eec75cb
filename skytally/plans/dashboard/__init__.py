"""Dashboard data products, their export, and the monthly refresh."""
