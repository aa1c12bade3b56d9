"""Salary, hiring and company reports. Each counts a posting only once, unlike the two published views."""
