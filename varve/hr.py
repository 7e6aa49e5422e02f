"""Entity definitions for the HR staff system, used as the lake's default registry."""

from varve.entities import Entity, Field, Registry

DOMAIN = "hr"
APPLICATION = "staff_system"

EMPLOYEE = Entity(
    "employee",
    (
        Field("employee_id", key=True),
        Field("first_name", personal=True),
        Field("last_name", personal=True),
        Field("email", personal=True),
        Field("phone_number", personal=True),
        Field("job_title"),
        Field("department", references="department.name"),
        Field("salary", "money", plausible="salary BETWEEN 50000 AND 100000"),
        Field("hire_date", "date", plausible="hire_date <= ds"),
        Field("address", personal=True),
    ),
    DOMAIN,
    APPLICATION,
)

DEPARTMENT = Entity(
    "department",
    (
        Field("department_id", key=True),
        Field("name"),
        Field("phone_number", personal=True),
        Field("budget", "money", plausible="budget > 0"),
        Field("address", personal=True),
    ),
    DOMAIN,
    APPLICATION,
)

REGISTRY = Registry([EMPLOYEE, DEPARTMENT])
