-- uses: cases
SELECT * FROM cases WHERE in_window AND school_number IS NOT NULL
