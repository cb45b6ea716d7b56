SELECT dept_id, dept_name, location FROM departments ANTI JOIN employees USING (dept_id)
