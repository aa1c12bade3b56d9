"""Entity resolution for vacancies, employers and job families across different ids and spellings."""
