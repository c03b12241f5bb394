from gatebook.cli import main

main()
