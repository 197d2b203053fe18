"""The staff reports in plain DuckDB SQL. The tests compare both forms."""

SALARY_ADJUSTMENTS = """
SELECT employee_id, first_name, last_name, salary,
       (nullif(salary, 45000) * if(salary < 45000, 1.07, 1.05))::DECIMAL(14, 2) AS new_salary,
       if(dept_id = 6, salary * 0.1, NULL)::DECIMAL(14, 2) AS bonus
FROM employees"""

SALARY_STANDINGS = """
SELECT employee_id, gender, salary, avg(salary) OVER () AS overall_avg_salary,
       avg(salary) OVER peers AS gender_avg_salary,
       (sum(salary) OVER (peers ORDER BY employee_id))::BIGINT AS running_salary,
       row_number() OVER (peers ORDER BY salary DESC NULLS LAST, employee_id) AS salary_position,
       rank() OVER (peers ORDER BY salary DESC NULLS LAST) AS salary_rank,
       dense_rank() OVER (peers ORDER BY salary DESC NULLS LAST) AS salary_dense_rank
FROM employees WINDOW peers AS (PARTITION BY gender)"""

SALARY_THRESHOLD_LISTS = """
WITH pay AS (SELECT employee_id, first_name, last_name, occupation, salary, dept_id FROM employees)
SELECT 'at_least_60000' AS result_set, * FROM pay WHERE salary >= 60000
UNION ALL SELECT 'at_least_50000', * FROM pay WHERE salary >= 50000
UNION ALL (SELECT 'one_employee', * FROM pay WHERE salary >= 60000 ORDER BY employee_id LIMIT 1)"""

# The mean salary to the cent, with halves away from zero, in integer arithmetic.
_MEAN_SALARY = """
    ((sign(sum(salary)) * ((200 * abs(sum(salary)) + count(salary))
        // nullif(2 * count(salary), 0)))::DECIMAL(16, 0) * 0.01)::DECIMAL(14, 2)"""

OCCUPATION_PAY_STATS = f"""
SELECT occupation, gender, count(*) AS employees, min(age) AS min_age, max(age) AS max_age,
       avg(age) AS avg_age, count(salary) AS salary_count, min(salary) AS min_salary,
       max(salary) AS max_salary, sum(salary)::BIGINT AS total_salary, {_MEAN_SALARY} AS avg_salary
FROM employees GROUP BY ALL HAVING avg_age > 40"""

GENDER_PAY_SUMMARY = f"""
WITH jobs AS (
    SELECT gender, avg(salary) AS pay, min(age) AS youngest
    FROM employees GROUP BY gender, occupation),
heads AS (SELECT gender, count(*) AS staff, {_MEAN_SALARY} AS per_head FROM employees GROUP BY ALL)
SELECT heads.gender, count(*) AS occupations, staff AS employees, per_head AS avg_salary,
       avg(pay) AS avg_occupation_salary, avg(youngest) AS avg_youngest_age
FROM heads JOIN jobs ON heads.gender IS NOT DISTINCT FROM jobs.gender GROUP BY ALL"""

EMPLOYEE_COHORTS = """
SELECT first_name, last_name, if(gender = 'Male', 'Old Man', 'Old Lady') AS label
FROM employees WHERE gender IN ('Female', 'Male') AND age > 40
UNION SELECT first_name, last_name, 'Highly Paid Employee' FROM employees WHERE salary >= 70000"""

EMPLOYEE_AGE_BANDS = """
SELECT employee_id, first_name, last_name, age,
       CASE WHEN age > 50 THEN 'On Death''s Door' WHEN age > 30 THEN 'Old'
            WHEN age <= 30 THEN 'Young' END AS age_band
FROM employees"""

EMPLOYEE_SEARCHES = """
SELECT 'name_starts_with_a' AS search, * FROM employees WHERE first_name ILIKE 'a%'
UNION ALL SELECT 'three_letter_a_name', * FROM employees WHERE first_name ILIKE 'a__'
UNION ALL SELECT 'born_after_1985', * FROM employees WHERE birth_date > DATE '1985-01-01'
UNION ALL SELECT 'mid_pay_not_female', * FROM employees
WHERE gender <> 'Female' AND salary >= 50000 AND salary <= 70000"""

EMPLOYEE_NEIGHBOUR_PAIRS = """
SELECT employee_id AS giver_id, first_name AS giver_first_name, last_name AS giver_last_name,
       lead(employee_id) OVER by_id AS receiver_id,
       lead(first_name) OVER by_id AS receiver_first_name,
       lead(last_name) OVER by_id AS receiver_last_name
FROM employees WINDOW by_id AS (ORDER BY employee_id) QUALIFY receiver_id - 1 = giver_id"""

EMPLOYEE_DIRECTORY_SORTED = """
SELECT row_number() OVER (ORDER BY gender DESC NULLS LAST, age DESC NULLS LAST, employee_id)
           AS position,
       employee_id, first_name, last_name, gender, age
FROM employees"""

EMPLOYEE_DIRECTORY_PAGE = """
SELECT row_number() OVER (ORDER BY first_name, employee_id) AS position,
       employee_id, first_name, last_name, age
FROM employees QUALIFY position IN (4, 5)"""

EMPLOYEE_INSERT_PROPAGATION = """
SELECT employee_id, first_name, last_name, NULL::INT AS age, NULL::VARCHAR AS gender,
       NULL::DATE AS birth_date
FROM employees"""

STAFF_ROSTERS = """
WITH everyone AS (
    SELECT employee_id, occupation, salary, dept_id, d.* EXCLUDE (employee_id), department_name
    FROM staff_payroll FULL JOIN staff_demographics d USING (employee_id)
    LEFT JOIN staff_departments ON dept_id = department_id),
paid AS (SELECT * FROM everyone SEMI JOIN staff_payroll USING (employee_id))
SELECT 'complete' AS roster, * FROM paid SEMI JOIN staff_demographics USING (employee_id)
WHERE department_name IS NOT NULL
UNION ALL SELECT 'payroll', * FROM paid
UNION ALL SELECT 'demographics', * FROM everyone SEMI JOIN staff_demographics USING (employee_id)"""

DEPARTMENT_MEMBERS = """
SELECT * FROM staff_demographics WHERE employee_id IN (
    SELECT employee_id FROM staff_payroll QUALIFY dept_id = min(dept_id) OVER ())"""

YOUNGER_STAFF_PAY = """
SELECT d.employee_id, gender, birth_date, salary FROM staff_demographics d
LEFT JOIN staff_payroll p ON d.employee_id = p.employee_id AND salary >= 50000
WHERE birth_date > DATE '1985-01-01'"""

STAFF_NAME_ROLL = """
SELECT first_name, last_name FROM staff_demographics
UNION SELECT first_name, last_name FROM staff_payroll"""
